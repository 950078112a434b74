"""End-to-end jobs that read inputs, chain the operators and write outputs."""
