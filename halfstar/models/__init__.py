"""Rating models: fitting, tuning, evaluation and recommendation."""
