"""DataFrame-to-DataFrame plans of the mart: staging, dimensions, facts and reports."""
