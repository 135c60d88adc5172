"""Business jobs: inbound supply, inventory plan, daily sales report, demand review."""
