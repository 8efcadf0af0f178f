-- Completed pathways per care system and quarter, and each against the same care system's 2018 quarter 1.
WITH b AS (
    WITH d AS (
        SELECT * FROM org_directory
        QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY fetched_at DESC) = 1
    ), valid AS (
        SELECT DISTINCT code AS icb FROM (
            SELECT json_extract_string(properties, '$.icb22cdh') AS code FROM code_lookups
            UNION ALL SELECT json_extract_string(properties, '$.icb23cdh') FROM code_lookups
        ) WHERE code IS NOT NULL
    ), succ AS (
        SELECT DISTINCT org_code, s.target AS successor FROM (
            SELECT org_code, unnest(from_json(succs, '[{"succ_type":"VARCHAR","target":"VARCHAR"}]')) AS s FROM d
        ) WHERE s.succ_type = 'Successor'
    ), cand AS (
        SELECT d.org_code, coalesce(succ.successor, d.org_code) AS candidate FROM d LEFT JOIN succ USING (org_code)
    ), par AS (
        SELECT DISTINCT org_code, r.target AS parent FROM (
            SELECT org_code, unnest(from_json(rels, '[{"status":"VARCHAR","rel_id":"VARCHAR","target":"VARCHAR"}]')) AS r
            FROM d
        ) WHERE r.status = 'Active'
    ), pc AS (
        SELECT upper(regexp_replace(postcode, '\s', '', 'g')) AS pc, min(lsoa_code) AS lsoa_code
        FROM postcodes GROUP BY 1
    ), lsoa_icb AS (
        SELECT DISTINCT lsoa11cd, code AS icb FROM lsoa_maps WHERE field = 'ICB22CDH'
    )
    , self AS (
        SELECT d.org_code, d.org_code AS icb FROM d JOIN valid ON valid.icb = d.org_code
    ), via_parent AS (
        SELECT DISTINCT cand.org_code, par.parent AS icb
        FROM cand JOIN par ON par.org_code = cand.candidate JOIN valid ON valid.icb = par.parent
    ), pcs AS (
        SELECT DISTINCT o.org_code, upper(regexp_replace(coalesce(o.postcode, cd.postcode), '\s', '', 'g')) AS postcode
        FROM cand JOIN d o ON o.org_code = cand.org_code LEFT JOIN d cd ON cd.org_code = cand.candidate
        WHERE coalesce(o.postcode, cd.postcode) IS NOT NULL
    ), via_pc AS (
        SELECT DISTINCT pcs.org_code, li.icb
        FROM pcs
        JOIN lsoa_icb li ON li.lsoa11cd = coalesce(
            (SELECT e.lsoa_code FROM pc e WHERE e.pc = pcs.postcode),
            (SELECT p.lsoa_code FROM pc p WHERE starts_with(p.pc, substr(pcs.postcode, 1, length(pcs.postcode) - 1))
             ORDER BY p.pc LIMIT 1))
    ), chosen AS (
        SELECT * FROM self
        UNION SELECT * FROM via_parent WHERE org_code NOT IN (SELECT org_code FROM self)
        UNION SELECT * FROM via_pc WHERE org_code NOT IN (SELECT org_code FROM self)
                                     AND org_code NOT IN (SELECT org_code FROM via_parent)
    )
    , xw AS (
        SELECT org_code AS provider, icb, count(*) OVER (PARTITION BY org_code) AS divisor
        FROM (SELECT DISTINCT org_code, icb FROM chosen WHERE icb IS NOT NULL)
    ), e AS (
        SELECT provider_org_code AS provider, rtt_part_description,
               list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                             lower(substr(trim(monthyr), 1, 3))) AS m,
               2000 + TRY_CAST(substr(trim(monthyr), 4, 2) AS INTEGER) AS y,
               gt_00_to_01_weeks_sum_1 + gt_01_to_02_weeks_sum_1 + gt_02_to_03_weeks_sum_1 + gt_03_to_04_weeks_sum_1 + gt_04_to_05_weeks_sum_1 + gt_05_to_06_weeks_sum_1 + gt_06_to_07_weeks_sum_1 + gt_07_to_08_weeks_sum_1 + gt_08_to_09_weeks_sum_1 + gt_09_to_10_weeks_sum_1 + gt_10_to_11_weeks_sum_1 + gt_11_to_12_weeks_sum_1 + gt_12_to_13_weeks_sum_1 + gt_13_to_14_weeks_sum_1 + gt_14_to_15_weeks_sum_1 + gt_15_to_16_weeks_sum_1 + gt_16_to_17_weeks_sum_1 + gt_17_to_18_weeks_sum_1 AS weeks_0_18,
               gt_18_to_19_weeks_sum_1 + gt_19_to_20_weeks_sum_1 + gt_20_to_21_weeks_sum_1 + gt_21_to_22_weeks_sum_1 + gt_22_to_23_weeks_sum_1 + gt_23_to_24_weeks_sum_1 + gt_24_to_25_weeks_sum_1 + gt_25_to_26_weeks_sum_1 + gt_26_to_27_weeks_sum_1 + gt_27_to_28_weeks_sum_1 + gt_28_to_29_weeks_sum_1 + gt_29_to_30_weeks_sum_1 + gt_30_to_31_weeks_sum_1 + gt_31_to_32_weeks_sum_1 + gt_32_to_33_weeks_sum_1 + gt_33_to_34_weeks_sum_1 + gt_34_to_35_weeks_sum_1 + gt_35_to_36_weeks_sum_1 + gt_36_to_37_weeks_sum_1 + gt_37_to_38_weeks_sum_1 + gt_38_to_39_weeks_sum_1 + gt_39_to_40_weeks_sum_1 + gt_40_to_41_weeks_sum_1 + gt_41_to_42_weeks_sum_1 + gt_42_to_43_weeks_sum_1 + gt_43_to_44_weeks_sum_1 + gt_44_to_45_weeks_sum_1 + gt_45_to_46_weeks_sum_1 + gt_46_to_47_weeks_sum_1 + gt_47_to_48_weeks_sum_1 + gt_48_to_49_weeks_sum_1 + gt_49_to_50_weeks_sum_1 + gt_50_to_51_weeks_sum_1 + gt_51_to_52_weeks_sum_1 AS weeks_18_52,
               gt_52_to_53_weeks_sum_1 + gt_53_to_54_weeks_sum_1 + gt_54_to_55_weeks_sum_1 + gt_55_to_56_weeks_sum_1 + gt_56_to_57_weeks_sum_1 + gt_57_to_58_weeks_sum_1 + gt_58_to_59_weeks_sum_1 + gt_59_to_60_weeks_sum_1 + gt_60_to_61_weeks_sum_1 + gt_61_to_62_weeks_sum_1 + gt_62_to_63_weeks_sum_1 + gt_63_to_64_weeks_sum_1 + gt_64_to_65_weeks_sum_1 + gt_65_to_66_weeks_sum_1 + gt_66_to_67_weeks_sum_1 + gt_67_to_68_weeks_sum_1 + gt_68_to_69_weeks_sum_1 + gt_69_to_70_weeks_sum_1 + gt_70_to_71_weeks_sum_1 + gt_71_to_72_weeks_sum_1 + gt_72_to_73_weeks_sum_1 + gt_73_to_74_weeks_sum_1 + gt_74_to_75_weeks_sum_1 + gt_75_to_76_weeks_sum_1 + gt_76_to_77_weeks_sum_1 + gt_77_to_78_weeks_sum_1 + gt_78_to_79_weeks_sum_1 + gt_79_to_80_weeks_sum_1 + gt_80_to_81_weeks_sum_1 + gt_81_to_82_weeks_sum_1 + gt_82_to_83_weeks_sum_1 + gt_83_to_84_weeks_sum_1 + gt_84_to_85_weeks_sum_1 + gt_85_to_86_weeks_sum_1 + gt_86_to_87_weeks_sum_1 + gt_87_to_88_weeks_sum_1 + gt_88_to_89_weeks_sum_1 + gt_89_to_90_weeks_sum_1 + gt_90_to_91_weeks_sum_1 + gt_91_to_92_weeks_sum_1 + gt_92_to_93_weeks_sum_1 + gt_93_to_94_weeks_sum_1 + gt_94_to_95_weeks_sum_1 + gt_95_to_96_weeks_sum_1 + gt_96_to_97_weeks_sum_1 + gt_97_to_98_weeks_sum_1 + gt_98_to_99_weeks_sum_1 + gt_99_to_100_weeks_sum_1 + gt_100_to_101_weeks_sum_1 + gt_101_to_102_weeks_sum_1 + gt_102_to_103_weeks_sum_1 + gt_103_to_104_weeks_sum_1 AS weeks_52_104,
               gt_104_weeks_sum_1 AS weeks_104_plus, total, total_all
        FROM rtt_extract WHERE treatment_function_name = 'Total'
    ), q AS (
        SELECT provider, rtt_part_description, CASE WHEN m <= 3 THEN y - 1 ELSE y END AS year,
               CAST(((m - 4 + 12) % 12) // 3 + 1 AS INTEGER) AS quarter,
               sum(weeks_0_18) AS weeks_0_18, sum(weeks_18_52) AS weeks_18_52, sum(weeks_52_104) AS weeks_52_104,
               sum(weeks_104_plus) AS weeks_104_plus, sum(total) AS total, sum(total_all) AS total_all
        FROM e GROUP BY 1, 2, 3, 4
    )
    SELECT CAST(q.year AS INTEGER) AS year, q.quarter, xw.icb AS org, q.rtt_part_description,
           sum(weeks_0_18 / divisor) AS weeks_0_18, sum(weeks_18_52 / divisor) AS weeks_18_52,
           sum(weeks_52_104 / divisor) AS weeks_52_104, sum(weeks_104_plus / divisor) AS weeks_104_plus,
           sum(total / divisor) AS total, sum(total_all / divisor) AS total_all
    FROM q JOIN xw USING (provider)
    GROUP BY 1, 2, 3, 4
), w AS (
    SELECT year, quarter, org,
           max(total) FILTER (WHERE rtt_part_description = 'Completed Pathways For Admitted Patients') AS completed_admitted,
           max(total) FILTER (WHERE rtt_part_description = 'Completed Pathways For Non-Admitted Patients') AS completed_non_admitted
    FROM b GROUP BY 1, 2, 3
), a AS (
    SELECT *, completed_admitted + completed_non_admitted AS completed_all FROM w
), base AS (
    SELECT org, completed_admitted AS ba, completed_non_admitted AS bn, completed_all AS bl FROM a WHERE year = 2018 AND quarter = 1
)
SELECT a.year, a.quarter, a.org, a.completed_admitted, a.completed_non_admitted, a.completed_all,
       CASE WHEN base.ba <> 0 THEN a.completed_admitted / base.ba END AS completed_admitted_vs_baseline,
       CASE WHEN base.bn <> 0 THEN a.completed_non_admitted / base.bn END AS completed_non_admitted_vs_baseline,
       CASE WHEN base.bl <> 0 THEN a.completed_all / base.bl END AS completed_all_vs_baseline
FROM a LEFT JOIN base ON base.org IS NOT DISTINCT FROM a.org
