"""Structured Streaming jobs: incremental prompts, reply lines, subscriber upserts and region risk.

Each job keeps its progress in a checkpoint folder, so a restart resumes
where it stopped. Outputs are written per micro-batch into a folder named
after the batch id and replaced as a whole when a batch is replayed, which
makes every write idempotent: a replay neither loses nor repeats rows.
"""
