"""Record streams: consume, tokenize, count, publish and resume."""
