"""Master data management: spelling standardisation, entity resolution, key migration and location normalisation."""
