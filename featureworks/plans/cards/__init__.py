"""Card fraud detection pipeline, from ingesting transaction files to scoring recent transactions."""
