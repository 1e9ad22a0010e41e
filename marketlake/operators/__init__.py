"""DataFrame-to-DataFrame operators: audits, cleaning, marts, KPIs and analyses."""
