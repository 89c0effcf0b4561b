"""End-to-end batch jobs: exploration, training, model comparison and scoring."""
