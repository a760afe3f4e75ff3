"""End-to-end jobs that orchestrate the other packages: loading, publishing, views and exports."""
