"""roomflow: live-room engagement analytics on Spark DataFrames and Structured Streaming.

Raw event payloads from one live video room (joins, likes, comments, gifts)
are cleaned, typed and counted in tumbling windows; lifetime and running
totals, audience figures, comment feeds and data-quality reports are built on
them; and the results go to topics, text archives and relational tables.
"""

__version__ = "0.1.0"
