"""Review helpfulness models, fitted with MLlib. Fitting runs Spark jobs and collects only the fitted weights."""
