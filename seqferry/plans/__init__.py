"""End-to-end jobs: dry-run plans, verified copies, ingest, manifests and export."""
