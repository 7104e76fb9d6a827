"""Column-level building blocks. None of them shuffles or starts a job."""
