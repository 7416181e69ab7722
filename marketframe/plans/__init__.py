"""End-to-end jobs that apply operators to their inputs and write the results to an output location."""
