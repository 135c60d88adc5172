"""Supply planning and sell-out analytics for a consumer-goods maker selling through distributors.

The package is a set of DataFrame transforms built on Spark:

- ``sources``: feed schemas, raw readers, curation of uploads and the sinks that land them.
- ``functions``: column expressions for periods, codes and measures.
- ``operators``: reusable relational building blocks (newest record, code remapping, densify, fold).
- ``plans``: the business jobs: inbound supply, inventory plan, daily sales report, demand review.
- ``streaming``: file-triggered ingestion of daily uploads with Structured Streaming.
"""

from distriflow.settings import RunSettings

__all__ = ["RunSettings"]
