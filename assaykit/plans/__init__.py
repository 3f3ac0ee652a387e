"""End-to-end jobs that read inputs, apply the operators and publish the results."""
