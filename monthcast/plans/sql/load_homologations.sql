SELECT productCode, vehicle, parseError FROM homologations_loaded
