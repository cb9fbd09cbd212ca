"""Load job specs, checkpoints, execution and cross-job reporting."""
