"""Multi-job pipelines: an end-to-end pipeline for each feed, and the nightly load that runs both."""
