"""Inputs: the stored tables (``tables``), and the raw message stream from the
broker or from a replay log of stored messages (``streams``)."""
