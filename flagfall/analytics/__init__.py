"""Analytics reports that complement the marts: revenue, demand, fares, time series and approximate aggregates."""
