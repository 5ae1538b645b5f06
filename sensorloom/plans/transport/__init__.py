"""Message transport analysis: loss, latency, duplicates, gateway handovers and reporting gaps."""
