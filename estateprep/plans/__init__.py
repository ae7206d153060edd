"""End-to-end plans: cleaning, the two preparations and ready-to-run jobs."""
