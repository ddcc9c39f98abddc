"""Structured Streaming jobs over a register that arrives as a stream.

Each job reads the register's Parquet files as a file stream, keeps its
running result in Spark's checkpointed state and writes every micro-batch
to a folder named by the batch id.  A batch re-run after a failure writes a
second, identical attempt, and readers take one committed attempt per
batch, so results are neither lost nor counted twice.  A restart with the
same working folder resumes where the last committed batch ended.
"""
