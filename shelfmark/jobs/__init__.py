"""End-to-end batch jobs: read the input, run the operators, store and report the results."""
