"""End-to-end batch jobs that read input paths and write output directories. Every job is safe to rerun."""
