FROM {{flights/kpi_cards in_airlines AND in_destinations AND in_months AND in_year}}
