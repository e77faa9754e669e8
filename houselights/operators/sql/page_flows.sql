WITH pooled AS (
    SELECT direction, target, date, bid, if(pv_rank <= 100, page, '其他页') AS page,
        coalesce(sum(uv), 0)::BIGINT AS uv, coalesce(sum(pv), 0)::BIGINT AS pv
    FROM rank_neighbours
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *,
    if(page = '', '启动app', string_split(page, '||')[1]) AS url_1,
    if(page IS NULL, NULL, coalesce(string_split(page, '||')[2], '')) AS vid_title,
    CASE
        WHEN url_1 IN ('点播', '演唱会直播', '电视直播', '原生弹幕直播页') THEN '播放页'
        WHEN url_1 IN (
            '播放记录', '收藏', '评论', '会员中心', '我的卡券', '会员卡兑换', '活动', '设置', '意见反馈', '剧集列表',
            '开通会员', '我的观影券', '我的订单', '会员片库', '个人资料编辑', '关于', '片库页面类'
        ) THEN '其他页'
        WHEN url_1 IN (
            '搜索', '正在缓存页', '我的', '已经缓存页', '启动app', '搜索结果页', '登陆页', '离线播放', '微信登陆',
            '腾讯登陆', '新浪登陆', '缓存空白页'
        ) THEN '功能页'
        WHEN url_1 IN ('首页频道页', '王牌强档', '频道管理', '专题', 'H5页面类') THEN '频道运营页'
        ELSE 'top100以外页面合集'
    END AS url_2
FROM pooled
