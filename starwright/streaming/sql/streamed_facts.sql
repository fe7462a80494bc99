SELECT row_id, airline_code, passenger_id, clase, aeronave, asiento, canal_venta, metodo_pago, origin, destination,
    departure, arrival, booking, ticket_price_usd_est
FROM {{flights/traced_tickets}}
