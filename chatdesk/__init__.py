"""chatdesk: a Spark-native support-chat and order-fulfilment mart.

The library links support chats to their orders, issue tags and chatbot steps
with point-in-time joins, classifies where each order stood when an agent took
the chat and which delivery SLA it missed first, stores the result as a
day-partitioned table and checks each day for duplicates, freshness and order
coverage.  Everything is expressed with the DataFrame API so that Catalyst
plans it and the work scales with the cluster.
"""

__all__ = ["config", "schemas"]
