"""Fleet-wide analyses: status, registry and cross-sensor comparisons."""
