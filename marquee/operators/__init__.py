"""DataFrame -> DataFrame steps shared by the models and pipelines."""
