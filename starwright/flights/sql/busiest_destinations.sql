FROM {{flights/top_destinations}} busiest (destination, flights)
