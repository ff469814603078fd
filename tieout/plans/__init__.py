"""Plans that wire operators into marts and jobs."""
