"""Skew-resistant DataFrame operators used to build the jobs. None shuffles an entire group to a single task."""
