"""Structured Streaming jobs: the feed to the topic, the topic to the raw zone
(with rejects), and live status counts. Each is the batch logic applied to a
streaming DataFrame, with progress in a checkpoint so that a stop and
restart neither loses nor repeats a row."""
