"""Entry points that run each job and analysis on a Parquet dataset, given ``(spark, folder)``.

``folder`` is read-only and follows the layout described in
:class:`wakeline.sources.dataset.Dataset`. Jobs write to a new store in the shared working directory.
"""
