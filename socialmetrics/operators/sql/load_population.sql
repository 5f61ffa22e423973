SELECT Jahr, ID_Gemeinde, Einwohnerzahl FROM municipality_population
