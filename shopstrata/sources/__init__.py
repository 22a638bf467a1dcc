"""Data sources and sinks: landing files, the manifest and each environment's tables."""
