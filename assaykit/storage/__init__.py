"""Storage for jobs: shared scratch space, named documents and merged tables."""
