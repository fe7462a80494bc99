FROM {{flights/kpi_cards in_year}}
