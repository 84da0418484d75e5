"""Study pipelines that compose operators into jobs, from source tables to results."""
