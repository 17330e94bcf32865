"""End-to-end jobs. Each takes its inputs and an output folder, commits its results there, and is safe to rerun."""
