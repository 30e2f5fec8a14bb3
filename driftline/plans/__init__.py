"""Ready-made jobs over a data folder of stored tables.

Each job takes a session and the folder holding ``tx_messages``, ``tx_events``,
``metric_log`` and ``anomaly_log`` (plus optional parameters) and returns a lazy
DataFrame. Jobs that maintain tables write them under the session's checkpoint
folder and return the table as read back.
"""
