SELECT productCode, vehicle FROM homologations_ok WHERE lower(vehicle.brand) = lower('Velora')
