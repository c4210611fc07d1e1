"""Restartable jobs on Structured Streaming and on committed progress tags.

Every job keeps its progress in a checkpoint folder and its output in a
:class:`larder.sources.stores.VersionedTable`. Each micro-batch commits its
output together with an ``epoch:<id>`` tag, so a batch that Spark replays
after a failure is recognised and skipped: nothing is lost or applied twice.
"""
