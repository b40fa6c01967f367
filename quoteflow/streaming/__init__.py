"""Structured Streaming jobs.

Each job reads a stream, runs the batch operators on every micro-batch inside
``foreachBatch`` and writes its outputs under ``<out>/<table>/batch_id=<n>``,
overwriting that one folder, so a replayed batch rewrites exactly what it
wrote before and a restart from the checkpoint loses and repeats nothing.
Small per-key state (retained snapshots, recent arrivals) is kept as a
versioned table written per batch: batch ``n`` reads version ``n - 1`` only.
"""
