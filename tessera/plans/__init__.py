"""Job plans: features, segmentations, descriptions, quality checks and ready-to-run jobs."""
