FROM {{flights/kpi_cards in_destinations}}
