"""Structured Streaming jobs: manifest following and incremental detections.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.  ``trigger(availableNow=True)`` runs a stream until it has
caught up with its source and then stops.
"""
