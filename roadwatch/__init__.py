"""roadwatch: road-camera footage analytics on Spark.

The library turns a listing of camera videos and the detector's output into
stored, validated detections with per-object motion, and summarises traffic
per date, camera, period and object class.  Every operator is a function from
DataFrame to DataFrame (or a Column helper); jobs in :mod:`roadwatch.plans`
compose them over tables read from a folder.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
