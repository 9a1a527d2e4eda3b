"""DataFrame operators: validation, cleaning, duplicate rules, cohorts, assignment, diagnostics and sketches."""
