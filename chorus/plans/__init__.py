"""Multi-step jobs: loading, labelling, snapshots, alerts and dashboard data."""
