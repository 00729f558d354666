"""Examples of jobs that bring their own parts to the library."""
