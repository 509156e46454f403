"""Iterative Spark graph jobs over locations and trips. Each job checkpoints to shared storage."""
