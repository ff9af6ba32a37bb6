-- One row per panel row and each of its 39 columns other than city_code, year, pro_code.
SELECT city_code, year,
       unnest(['fsj2',
              'mayor_promotion3y',
              'mayor_plan',
              'gender2',
              'race6',
              'mayor_age',
              'mayor_c_edu',
              'mayor_c_central_exp',
              'mayor_c_prov_exp',
              'mayor_c_county_exp',
              'mayor_c_soe_exp',
              'mayor_c_univ_exp',
              'mayor_c_league',
              'mayor_connection_work',
              'lpop_1',
              'lgdp_1',
              'lrev_1',
              'grp_growth_1',
              'per_pop',
              'gdp',
              'rev',
              'grp_growth',
              'grp_per',
              'inv1_per',
              'land_per',
              'rev_per',
              'per_pop_1',
              'per_pop_2',
              'grp_1',
              'grp_2',
              'budget_income_1',
              'budget_income_2',
              'grp_per_1',
              'area_total',
              'lnarea',
              'uerate',
              'land_price',
              'area_plot',
              'value_plot']) AS variable,
       unnest([CAST(fsj2 AS DOUBLE),
              CAST(mayor_promotion3y AS DOUBLE),
              CAST(mayor_plan AS DOUBLE),
              CAST(gender2 AS DOUBLE),
              CAST(race6 AS DOUBLE),
              CAST(mayor_age AS DOUBLE),
              CAST(mayor_c_edu AS DOUBLE),
              CAST(mayor_c_central_exp AS DOUBLE),
              CAST(mayor_c_prov_exp AS DOUBLE),
              CAST(mayor_c_county_exp AS DOUBLE),
              CAST(mayor_c_soe_exp AS DOUBLE),
              CAST(mayor_c_univ_exp AS DOUBLE),
              CAST(mayor_c_league AS DOUBLE),
              CAST(mayor_connection_work AS DOUBLE),
              CAST(lpop_1 AS DOUBLE),
              CAST(lgdp_1 AS DOUBLE),
              CAST(lrev_1 AS DOUBLE),
              CAST(grp_growth_1 AS DOUBLE),
              CAST(per_pop AS DOUBLE),
              CAST(gdp AS DOUBLE),
              CAST(rev AS DOUBLE),
              CAST(grp_growth AS DOUBLE),
              CAST(grp_per AS DOUBLE),
              CAST(inv1_per AS DOUBLE),
              CAST(land_per AS DOUBLE),
              CAST(rev_per AS DOUBLE),
              CAST(per_pop_1 AS DOUBLE),
              CAST(per_pop_2 AS DOUBLE),
              CAST(grp_1 AS DOUBLE),
              CAST(grp_2 AS DOUBLE),
              CAST(budget_income_1 AS DOUBLE),
              CAST(budget_income_2 AS DOUBLE),
              CAST(grp_per_1 AS DOUBLE),
              CAST(area_total AS DOUBLE),
              CAST(lnarea AS DOUBLE),
              CAST(uerate AS DOUBLE),
              CAST(land_price AS DOUBLE),
              CAST(area_plot AS DOUBLE),
              CAST(value_plot AS DOUBLE)]) AS value
FROM city_panel
