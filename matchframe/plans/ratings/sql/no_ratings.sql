SELECT '' AS league, '' AS team, 0::DOUBLE AS elo WHERE false
