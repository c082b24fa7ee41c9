"""Credit-risk analytics on Spark: from raw payments to monitored credit scores.

``plans`` and ``streaming`` contain the runnable jobs. They are composed of ``operators``
(DataFrame transformations), ``models`` (classifier training, persistence and scoring),
``functions`` (column expressions) and ``sources`` (inputs and stored tables). ``api`` is the
high-level interface for building features and labels from a payments DataFrame.
"""

__version__ = "0.1.0"
