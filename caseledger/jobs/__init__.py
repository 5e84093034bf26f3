"""Jobs that modify a database or write files.

Jobs that modify tables take an open ``Transaction``, so the caller controls what is committed
together. Each has a dry-run counterpart taking ``(spark, folder)``, which runs the job on a shallow
clone of the folder's tables and returns the result. The source folder is never modified.
"""
