"""Source table schemas and business rules shared by all jobs."""
