"""Jobs that write their results to storage.

Most take ``(spark, source, folder, day)``, then read back and return the written output. If ``folder``
is omitted, they write to a new folder in the cluster's shared scratch storage.
"""
