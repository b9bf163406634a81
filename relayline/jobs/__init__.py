"""Ready-made jobs over the service's tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables as
``<name>.parquet``. Jobs that write (snapshots, catalog and database tables,
stream checkpoints) write under a fresh folder of the session's shared work
root (see ``relayline.session``) unless given explicit targets, and return
what they wrote, read back, as a DataFrame.
"""
