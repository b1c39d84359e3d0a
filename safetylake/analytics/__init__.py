"""Analytics for the road safety dashboard: breakdowns by time, location, conditions and casualty group."""
