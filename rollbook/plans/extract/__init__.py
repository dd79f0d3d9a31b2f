"""The 80-field extract record for sampled students, and the jobs that export it."""
