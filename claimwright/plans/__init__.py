"""Entry points that orchestrate the layers into the daily and ten-minute pipelines."""
