"""Business logic: reports and audits as DataFrame transformations that write no output."""
